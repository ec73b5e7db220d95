"""Rating models. Per-user and per-movie data stays in DataFrames and is never collected to the driver."""
