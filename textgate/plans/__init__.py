"""End-to-end jobs. Each chains operators, evaluates its gates and writes to an output directory."""
