"""Idempotent jobs that persist their output. Each can be interrupted at any point and rerun with the same result."""
