"""Load plans: the steps that atomically load an export or a staged batch into the warehouse."""
