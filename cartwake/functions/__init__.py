"""Column expressions: JSON payloads, UTC time, money, rates and display labels."""
