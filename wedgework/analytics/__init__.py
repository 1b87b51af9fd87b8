"""Exact graph analytics built on degrees, wedges and triangles."""
