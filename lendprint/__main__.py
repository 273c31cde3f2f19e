from lendprint.cli import main

main()
