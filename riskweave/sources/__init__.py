"""Readers and writers for the credit tables, the glossary and model outputs."""
