"""Generic ``DataFrame -> DataFrame`` operators with no trip-specific logic."""
