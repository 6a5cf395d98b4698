"""Jobs that apply the operators to a warehouse. Each is safe to rerun after an interruption at any point."""
