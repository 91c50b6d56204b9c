"""Table-level operators: typing, checks, sinks, versions, integrity and profiling."""
