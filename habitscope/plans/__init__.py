"""The analyses, grouped by dashboard and purpose, and the batch reports that write them."""
