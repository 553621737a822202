"""Binary token id files for training: the encoder, the shard file format, and sharded corpus I/O."""
