"""DataFrame-to-DataFrame operators over movement, points and logs."""
