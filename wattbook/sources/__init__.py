"""File I/O for input tables, the landing zone, the store and exports."""
