"""Convert conversation logs into well-formed training text."""
