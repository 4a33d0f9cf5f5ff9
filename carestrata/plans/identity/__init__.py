"""Entity resolution for patients with multiple ids and facilities with a common owner."""
