"""Business logic expressed as DataFrame transformations. This package performs no writes."""
