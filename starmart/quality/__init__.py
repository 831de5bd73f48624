"""Validation and failure reporting for invoice lines and staged batches."""
