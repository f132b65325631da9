"""Geospatial analysis of ads: grid cells, dense zones, nearby comparables and same-property matching."""
