"""Sampling- and sketch-based approximations for metrics too expensive to compute exactly."""
