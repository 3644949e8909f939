"""Mapping approval workflow: current state, history and allowed transitions."""
