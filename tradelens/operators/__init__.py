"""DataFrame-in, DataFrame-out building blocks over tax lines and items."""
