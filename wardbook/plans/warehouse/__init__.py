"""Loads the warehouse tables ``house`` and ``house_analysis`` from the raw table and maintains them."""
