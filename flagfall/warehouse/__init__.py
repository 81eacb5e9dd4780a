"""Jobs that load, build, incrementally update and repair warehouse tables. Each is safe to rerun after a failure."""
