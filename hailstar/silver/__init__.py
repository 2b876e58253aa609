"""The silver layer: validated trips from all services in a unified, typed and labelled schema."""
