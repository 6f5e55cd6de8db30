"""DataFrame -> DataFrame operators shared by the batch and speed layers."""
