"""Bronze layer: raw source rows with lineage to their source file and load run."""
