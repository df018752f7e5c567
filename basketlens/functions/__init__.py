"""Column expressions: IPv4 and CIDR parsing, event-line parsing, UTC time."""
