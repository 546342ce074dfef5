"""Where jobs read from and write to: endpoints and their readers and writers."""
