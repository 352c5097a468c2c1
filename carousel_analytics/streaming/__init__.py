"""Structured Streaming jobs: continuous loading of landed lines, running click-through
counts, pay-to-tap attribution as both streams arrive, and late-line reporting."""
