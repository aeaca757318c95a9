"""End-to-end jobs: they read inputs, write tables and artefacts, and return results."""
