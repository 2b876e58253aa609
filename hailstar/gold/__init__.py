"""Gold layer: a star schema with one trip fact table and eight dimensions."""
