"""DataFrame operators: windows, joins, tables, profiles and checks."""
