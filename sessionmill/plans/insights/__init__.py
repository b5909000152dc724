"""Analyses beyond the standard reports: agent adoption, tool performance and cost."""
