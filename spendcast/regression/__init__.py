"""Least-squares polynomial regression of revenue on channel spend: training, tuning and evaluation."""
