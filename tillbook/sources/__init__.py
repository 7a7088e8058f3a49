"""Table reads with declared schemas, shared base views and stream readers."""
