"""Institution and address history derived from record versions."""
