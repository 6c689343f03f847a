"""Reading landing files and catalog tables; writing tables, partitions and CSV."""
