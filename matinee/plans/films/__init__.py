"""Film viewing analytics: trends, long-tail distribution and genre co-occurrence."""
