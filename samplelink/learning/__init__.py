"""Lightweight models trained with Spark for cases the rule-based logic cannot resolve."""
