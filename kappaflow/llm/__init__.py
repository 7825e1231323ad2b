"""Preparation of training text at scale: filters, duplicates, licences, quality, mixing, packing, sharding."""
