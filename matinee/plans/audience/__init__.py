"""Audience analytics: activity, retention, profiles and breakdowns by region and age."""
