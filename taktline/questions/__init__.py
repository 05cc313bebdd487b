"""Batch question answering for managers: entity resolution, structured requests and natural-language questions."""
