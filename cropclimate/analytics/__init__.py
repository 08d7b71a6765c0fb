"""Analyses of harvests, the farm survey, weather stations and rainfall."""
