"""Ride service pipeline: loads CSV drops of six entities into current-state silver and SCD Type 2 gold tables."""
