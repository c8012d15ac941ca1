"""Readers, guards and writers for the panel's input tables."""
