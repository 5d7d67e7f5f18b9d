"""Generic DataFrame -> DataFrame operators used by the panel stages."""
