import sys

from cadenza.cli import main

try:
    sys.exit(main())
except BrokenPipeError:
    # The reader of the output (for example `head`) closed it early.
    sys.exit(0)
