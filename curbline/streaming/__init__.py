"""Structured Streaming jobs that keep warehouse tables current as vendor data arrives."""
