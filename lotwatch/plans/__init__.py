"""Batch jobs over a store. Each makes one atomic commit, so an interrupted job changes nothing and is safe to rerun."""
