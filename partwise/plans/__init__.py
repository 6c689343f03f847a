"""End-to-end jobs: read landing data, transform it, publish tables and check them."""
