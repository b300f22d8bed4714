import sys

from marketbars.cli import main

sys.exit(main())
