"""Bookstore analytics: purchases joined to customers, books and addresses."""
