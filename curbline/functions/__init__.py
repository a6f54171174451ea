"""Column expressions for timestamps, feed fields, points, map projection and JSON values."""
