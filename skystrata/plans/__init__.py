"""Jobs that move data between lakehouse layers, and the workflow that orchestrates them."""
