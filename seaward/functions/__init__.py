"""Scalar column expressions shared by the operators (all JVM-side built-ins)."""
