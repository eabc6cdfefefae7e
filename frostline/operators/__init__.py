"""Lazy DataFrame operators: cleaning, rollups, timelines, features, scores."""
