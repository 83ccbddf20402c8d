"""Retail business logic as plain DataFrame transformations. Jobs decide what is persisted."""
