"""Medallion layer definitions, expressed as lazy DataFrame transformations."""
