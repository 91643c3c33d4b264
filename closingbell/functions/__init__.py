"""Column expressions. Each rule is defined once here and shared by batch and streaming jobs."""
