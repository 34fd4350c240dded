"""Audits of delivery guarantees: completeness, duplicates, ordering, payload integrity and offset commits."""
