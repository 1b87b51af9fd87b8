"""Core graph operators: edge cleaning, degrees, wedges, triangles, and skew-resistant joins."""
