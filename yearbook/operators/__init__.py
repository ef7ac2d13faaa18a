"""DataFrame-to-DataFrame transformations that do not reference tables or publish output."""
