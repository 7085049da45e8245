"""Trip table maintenance: schema evolution, corrections and repairs."""
