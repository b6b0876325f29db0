import sys

from marginloom.cli import main

sys.exit(main())
