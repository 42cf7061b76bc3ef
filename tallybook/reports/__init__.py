"""Read-only reports on delivery quality, searches, dishes, traffic and visitors."""
