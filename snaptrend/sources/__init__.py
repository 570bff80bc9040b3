"""Readers: raw landed documents, slot manifests and the loaded snapshot tables."""
