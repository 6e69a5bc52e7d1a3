"""Reusable column expressions (all JVM-side, codegen friendly)."""
