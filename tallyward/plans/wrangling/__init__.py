"""Data wrangling jobs for shop data: logs, manually entered sign-ups, orders, products and text."""
